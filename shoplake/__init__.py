"""shoplake: an e-commerce event lake on Spark.

Three JSON event feeds (orders, page views called sessions, inventory
movements) arrive on topics, are ingested into append-only raw tables, cleaned
into clean tables, staged, modelled into marts, checked and analysed.  Every
step is a Spark DataFrame plan; see the README for the job list.
"""

__version__ = "0.1.0"
