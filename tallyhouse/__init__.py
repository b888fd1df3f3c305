"""tallyhouse: an online-shop analytics warehouse built on Spark DataFrames.

Raw shop exports (users, products, distribution centers, orders, order items,
inventory and web events) are staged, cleaned into dimension and fact tables,
aggregated into daily sales metrics and dashboard reports, and verified with
data-quality checks. Every step is a function from DataFrames to DataFrames so
Catalyst plans the whole job and the work spreads over the cluster.
"""

__version__ = "0.1.0"
