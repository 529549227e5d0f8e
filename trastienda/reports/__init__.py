"""Reports on sales, customers, products, stock, marketing, support and payments.

Facts are pre-aggregated before joins to avoid data skew: each account, product or campaign
contributes at most one row per task to a shuffle, regardless of its size.
"""
