"""End-to-end jobs composed from the operators: training, scoring, registration, ingestion and TF-IDF."""
