"""Names of the warehouse tables maintained by the jobs."""

RAW_OBSERVATIONS = "bronze.observations"
RAW_SPECTRA = "bronze.feed_spectra"
LANDED_RELEASES = "bronze.landed_releases"
RELEASE_RECORDS = "bronze.release_records"
RELEASE_QUARANTINE = "bronze.release_quarantine"

WATERMARK = "control.ingestion_watermark"
LOAD_PLAN = "control.load_plan"
BACKFILL_LOADS = "control.backfill_loads"
RECORD_LOADS = "control.record_loads"

OBSERVATIONS = "silver.observations"
SPECTRA = "silver.spectra"
MATCHES = "silver.matches"
NEARBY_MATCHES = "silver.nearby_matches"
RELEASE_HISTORY = "silver.release_history"
LATEST_MEASUREMENTS = "silver.latest_measurements"
QUARANTINE = "silver.quarantine"

GOLD = "gold.observations"


def feed_table(feed: str) -> str:
    """Return the name of the bronze table for a feed's most recently loaded release."""
    return f"bronze.feed_{feed}"


def delivery_table(delivery_id: str) -> str:
    """Return the name of the bronze table for an incremental delivery of observations."""
    return f"bronze.delivery_{delivery_id}"
