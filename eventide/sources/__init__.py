"""Sources: table loading, Kafka-record ingestion and parsing, rule feeds."""
