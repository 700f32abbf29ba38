"""brickyard: a PySpark warehouse for retail sales extracts.

Raw CRM and ERP extracts land in a bronze layer, are cleansed into a silver
layer and are published as a star schema (customer and product dimensions and
a sales fact) in a gold layer.  Every step is a DataFrame transformation made
of built-in Spark expressions, so Catalyst plans it and the work scales with
the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "queries"]
