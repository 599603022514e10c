"""Consumer credit-risk analytics on Apache Spark.

Package layers, from lowest to highest:

- ``functions``: column expressions for scores, bands, limits and decisions.
- ``operators``: DataFrame transformations such as exact quantiles, metrics and policy searches.
- ``models``: feature encoding, credit default models, feature importance and calibration.
- ``sources``: readers, writers and persisted tables.
- ``jobs`` and ``streaming``: entry points that read input paths and write to an output directory.
- ``plans``: named queries over a directory of tables.
"""

__version__ = "0.1.0"
