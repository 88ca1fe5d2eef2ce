"""Writers for named files, reports, keyed tables and the snapshot. None of them deletes data."""
