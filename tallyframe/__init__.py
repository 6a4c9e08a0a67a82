"""tallyframe: retail and e-commerce analytics on Spark DataFrames.

The library reads raw shop, store-chain and order/line tables, cleans and
reconciles them, checks keys and relations, answers subquery-style questions
(above the mean, top with ties, never used) and runs business analyses
(margin, seasonality, cohorts, funnels, delivery delay, returns, coupons).

Every job is a declarative DataFrame plan, so Catalyst prunes columns, pushes
filters into the Parquet scan and picks join strategies; adaptive execution
re-plans joins and splits skewed partitions at run time.
"""

__version__ = "0.1.0"
