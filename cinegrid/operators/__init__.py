"""DataFrame -> DataFrame operators of the catalog job."""
