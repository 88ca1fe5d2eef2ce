"""Parameters for the built-in queries. The underlying jobs and operators are not limited to these values."""

from barloom.jobs.export import ExportRange, ExportSpec

EXPORT_RANGE = ExportRange.parse("20250828", "20250905")
STOCK_EXPORT = ExportSpec("stock", EXPORT_RANGE)
AS_OF_DATE = "20250905"
# Timestamps at which the serving dataset is updated and rebuilt.
UPDATE_TIME = "2025-09-03 00:00:00"
REBUILD_TIME = "2025-09-04 12:00:00"

NUM_SHARDS = 4
TRIAL_INSTRUMENTS = 20
SAMPLE_ROWS = 100
