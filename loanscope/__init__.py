"""loanscope: loan-portfolio risk analytics as Spark DataFrame jobs.

From a payment ledger (one row per instalment or payment line) and a loan
register (one row per listed loan), the library scores each loan on lateness,
payment coverage, outstanding balance and collection activity; describes the
scores and finds outliers; profiles data quality; ranks borrower attributes by
correlation, ANOVA, chi-square, Cramer's V and mutual information; and compares
customer segments with the whole portfolio.

Every operator takes and returns DataFrames and is planned by Catalyst, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
