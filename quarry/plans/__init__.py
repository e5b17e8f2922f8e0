"""Domain jobs. Each job function takes ``(spark, data_dir)`` and returns a lazy DataFrame;
the DataFrame-level operators they are built from take DataFrames and column names only."""
