"""Generic DataFrame operators: exact order statistics, period change, shares,
histograms, ranking curves and column profiles."""
