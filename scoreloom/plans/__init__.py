"""ETL jobs that clean deliveries and load them into the stored data model."""
