"""larder: Spark DataFrame jobs for recipe planning, card piles, farm grids and
player account logs.

Every public function takes and returns DataFrames (or a SparkSession and a
folder of Parquet tables) and leaves physical planning to Catalyst.
"""

__version__ = "0.1.0"
