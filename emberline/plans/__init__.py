"""Ready-made analyses, each a function from input DataFrames to a result
DataFrame. ``emberline.reports`` binds them to a folder of Parquet tables."""
