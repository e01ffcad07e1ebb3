"""tiffin: a PySpark engine for food-delivery order data.

It turns a raw stream of JSON order records into a typed star schema (one
order fact table, customer, restaurant and rider dimensions), keeps that
schema honest with integrity checks, and answers the dashboard questions
(order trends, popular restaurants and cuisines, delivery times) on top of it.

Everything is expressed with the DataFrame, SQL and Structured Streaming APIs,
so Catalyst plans the work and the same code runs on a laptop or a cluster.
"""

__all__ = ["schema"]
