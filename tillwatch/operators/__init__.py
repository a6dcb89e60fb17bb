"""DataFrame transformations.

Most operators are lazy and only build a query plan. Those that reuse an intermediate result materialize it
eagerly in the directory set by ``spark.checkpoint.dir``. A parameter named ``costed`` takes a
:class:`tillwatch.operators.costing.CostedSales`: the sales lines and the catalog used to cost them.

Time series operators take ``keys``, the columns that identify a series, so the same plan works shop-wide
(no keys), per country or per product. Window functions only run over rows already aggregated to one per
series and period, so the size of a series is bounded by the number of periods rather than by sales
volume.
"""
