"""Data ingestion: discover department files, decode them on executors and prepare them for staging."""
