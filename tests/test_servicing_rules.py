"""Servicing and identity rules on small tables, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

from creditmart.operators import identity, outlook, profiles, servicing

NAMES = "loan_id string, snapshot_date date, due_amt float, paid_amt float"


def month(number: int) -> dt.date:
    return dt.date(2023 + number // 12, number % 12 + 1, 1)


def allocated_by_hand(months: list[tuple]) -> set[tuple]:
    """Pay every cent by itself, oldest instalment first."""
    due = [m for m, d, _ in months for _ in range(max(round((d or 0) * 100), 0))]
    paid = [m for m, _, p in months for _ in range(max(round((p or 0) * 100), 0))]
    pairs = list(zip(due, paid, strict=False))
    return {(month(d), month(p), pairs.count((d, p)), due.count(d) - sum(x == d and y <= p for x, y in pairs))
            for d, p in set(pairs)}


def test_payments_settle_the_oldest_cents(spark):
    rng = random.Random(1)
    amounts = [None, -1.0, 0.0, 0.25, 0.5, 0.5, 0.75, 1.0, 2.25]
    loans = {f"L{i}": [(m, rng.choice(amounts), rng.choice(amounts)) for m in range(rng.randint(1, 9))]
             for i in range(60)}
    rows = spark.createDataFrame([(loan, month(m), due, paid) for loan, months in loans.items()
                                  for m, due, paid in months], NAMES)
    found = servicing.allocate_payments(rows).collect()
    for loan, months in loans.items():
        assert {tuple(r)[1:] for r in found if r.loan_id == loan} == allocated_by_hand(months)
    assert servicing.allocate_payments(rows.limit(0)).count() == 0


def test_late_spells_match_a_pattern(spark):
    """Months as letters: L(ate), C(urrent), S(lightly late), U(nknown); - is no row."""
    rng = random.Random(2)
    letters = {"L": 45, "C": 0, "S": 10, "U": None}
    loans = {f"L{i}": "".join(rng.choice("LLCCSU-") for _ in range(24)) for i in range(80)}
    rows = spark.createDataFrame(
        [(loan, month(m), letters[c], "C1") for loan, text in loans.items()
         for m, c in enumerate(text) if c != "-"],
        "loan_id string, snapshot_date date, dpd int, Customer_ID string")
    expected = set()
    for loan, text in loans.items():
        spells = [(s.start(), s.end() - 1) for s in re.finditer("L[^C]*C?", text)]
        expected |= {(loan, month(b[0]), month(a[0]), month(a[1]), "C1")
                     for a, b in itertools.pairwise(spells) if b[0] - a[0] <= 12}
    assert {tuple(r) for r in servicing.repeat_delinquencies(rows).collect()} == expected


def test_curve_worked_by_hand(spark):
    """Defaults at 2 and 3, censored at 2 and 4: 3/4, then half of it."""
    rows = [("a", 1, 0), ("a", 2, 31), ("a", 3, 61), ("b", 2, 0), ("c", 1, 29), ("c", 3, 30), ("d", 4, None),
            ("e", 0, 90)]
    months = spark.createDataFrame(rows, "loan_id string, mob int, dpd int")
    ages = spark.createDataFrame([(loan, 34) for loan in "abcd"], "loan_id string, age int")
    found = outlook.default_free_curves(months, ages).orderBy("mob").collect()
    assert [tuple(r) for r in found] == [("30", 2, 4, 1, 1, 0.75), ("30", 3, 2, 1, 0, 0.375),
                                         ("30", 4, 1, 0, 1, 0.375)]


def test_forecast_repeats_observed_moves(spark):
    """Loans of age 0 kept half their balance, a quarter of it in arrears."""
    rows = [("a", month(0), 0, 0, 100.0), ("a", month(1), 1, 0, 25.0), ("b", month(0), 0, 0, 100.0),
            ("b", month(1), 1, 35, 75.0), ("c", month(2), 0, 0, 1000.0), ("c", month(3), 1, 90, 7.0)]
    months = spark.createDataFrame(
        rows, "loan_id string, snapshot_date date, mob int, dpd int, balance float")
    found = {(r.months_ahead, r.bucket): r.balance
             for r in outlook.arrears_forecast(months, month(2), 2).collect()}
    assert len(found) == 18
    assert {k: v for k, v in found.items() if v} == {
        (0, "current"): 1000.0, (1, "current"): 125.0, (1, "30-59"): 375.0}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def groups_by_hand(people: list[tuple]) -> dict[str, str]:
    """Compare everybody with everybody."""
    def bare(name):
        return re.sub(r"\s", "", (name or "").lower())

    def proper(ssn):
        return ssn and re.fullmatch(r"\d{3}-\d\d-\d{4}", ssn.strip(" ")) and ssn.strip(" ")

    person = {customer: customer for customer, *_ in people}
    for (a, name, ssn, job), (b, other, number, trade) in itertools.combinations(people, 2):
        both = proper(ssn) and proper(number)
        known = proper(ssn) == proper(number) if both else job is not None and job == trade
        if known and bare(name) and bare(other) and edits(bare(name), bare(other)) <= 2:
            low, high = sorted((person[a], person[b]))
            person = {c: low if p == high else p for c, p in person.items()}
    return person


def test_people_equal_comparing_everybody(spark):
    """Made-up names of all lengths with random typing errors, of which many share a
    number or an occupation."""
    rng = random.Random(3)

    def mistyped(name):
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(name))
            name = name[:at] + rng.choice(["", "x", "é"]) + name[at + rng.randint(0, 1):]
        return name

    stems = ["".join(rng.choice("abcd ") for _ in range(n)) for n in (1, 2, 3, 6, 12, 23, 24, 25, 26, 27, 28, 60)]
    people = [(f"C{i:03}", rng.choice([mistyped(rng.choice(stems)).title(), None] if i % 20 == 0 else
                                      [mistyped(rng.choice(stems)).title()]),
               rng.choice([None, "X9?-#!", " 111-22-3333 ", f"222-33-{rng.randint(0, 99):04}"]),
               rng.choice([None, "Chef", "chef", "Nurse"])) for i in range(260)]
    table = spark.createDataFrame(people + people[:5] + [(None, "A", None, "Chef")],
                                  "Customer_ID string, Name string, SSN string, Occupation string")
    expected = groups_by_hand(people)
    found = identity.identity_groups(table).collect()
    assert {r.Customer_ID: r.person_id for r in found} == expected
    sizes = list(expected.values())
    assert all(r.customer_ids == sizes.count(r.person_id) for r in found)
    assert len(set(sizes)) > 20 and len(found) == 260
    assert identity.identity_groups(table.limit(0)).count() == 0


def test_returning_profile_starts_a_new_row(spark):
    attributes = spark.createDataFrame(
        [("C", month(m), age, "Chef") for m, age in ((0, 30), (1, 30), (3, 31), (5, 30), (5, 29))],
        "Customer_ID string, snapshot_date date, Age int, Occupation string")
    financials = spark.createDataFrame(
        [("C", month(m), float("nan"), 1.0, None) for m in (1, 2)],
        "Customer_ID string, snapshot_date date, Annual_Income float, Outstanding_Debt float, "
        "Credit_History_Age_Months int")
    found = profiles.profile_intervals(attributes, financials).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.Age) for r in found] == [
        (month(0), month(1), 30), (month(1), month(3), 30), (month(3), month(5), 31), (month(5), None, 30)]
