"""stockplan: demand forecasting and stock planning on Apache Spark.

The package turns raw inventory and invoice sheets into cleaned tables, monthly
demand series, forecasts, backtests, stockout risk, order recommendations,
alerts, report datasets and answers to plain-English questions.  Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.

Layout:
    functions/  column expressions (number and date parsing, text parsing)
    operators/  DataFrame -> DataFrame building blocks
    sources/    readers and writers of tables and report datasets
    plans/      named end-to-end jobs taking (spark, data_dir)
    streaming/  incremental versions of the ingestion and monitoring jobs
"""

__version__ = "0.1.0"
