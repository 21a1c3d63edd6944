"""Statistical models of the companies, trained with MLlib on the cluster."""
