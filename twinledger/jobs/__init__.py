"""Claims jobs. Each takes a SparkSession and a directory of Parquet tables (or `Tables`) and returns a DataFrame.

Jobs that also write output take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each job's companion `*_sql` module holds a brute-force reference implementation
in DuckDB SQL, which the tests compare the job against.
"""
