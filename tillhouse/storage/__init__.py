"""Output storage: Parquet directories on the cluster's file system, registered in the Spark catalog."""
