"""tallyspark: billing-data ETL and shipment-cost analytics on Apache Spark.

Messy client and invoice feeds (three CSV layouts each, plus client register
documents) are cleaned, de-duplicated, merged into golden client records,
joined into a priced invoice fact table and analysed, all as lazy Spark
DataFrame plans. See README.md for the job catalogue.
"""

__version__ = "0.1.0"
