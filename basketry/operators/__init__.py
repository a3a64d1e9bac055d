"""The shop's reports and jobs as functions of DataFrames.

Operators take DataFrames and parameters and return a DataFrame; they read
no files of their own and never read the clock.  A few run small actions
while building their result because the plan depends on them (a row count,
quantile bounds for id buckets, a checkpoint of a bounded intermediate such
as a top-k list); none brings table data to Spark's driver.
"""
