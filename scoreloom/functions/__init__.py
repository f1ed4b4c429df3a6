"""Native column expressions that clean and convert feed values without Python UDFs."""
