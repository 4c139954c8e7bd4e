"""DataFrame -> DataFrame operators of the medallion layers and reports."""
