"""pricebook: a Spark-native refresh of a cloud compute catalogue and its retail price list.

The package flattens raw SKU records and price-list pages into typed tables,
compares hourly VM prices across operating systems and purchase options, and
keeps a history of that comparison, using built-in DataFrame operations.
"""
