"""Jobs that ingest published trip files into the warehouse."""
