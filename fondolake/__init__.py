"""fondolake: market-data and mutual-fund analytics on Spark DataFrames.

Stored API responses, regulator pages, fund brochures, holdings files, a document
store and probe logs are read as tables; every operator is a DataFrame to DataFrame
transformation that runs over all entities at once.
"""

__version__ = "0.1.0"
