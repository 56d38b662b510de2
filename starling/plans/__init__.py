"""Jobs and reports: DataFrame plans built from the operators and functions."""
