"""creditmart: point-in-time-correct credit-risk datasets on Apache Spark.

Raw monthly lending extracts are landed (bronze), typed and repaired
(silver), and turned into default labels, application-time features and a
training table (gold), with reports, drift checks and streaming variants
built from the same DataFrame operators.
"""

__version__ = "0.1.0"
