"""Table operators: DataFrame -> DataFrame steps of the credit mart."""
