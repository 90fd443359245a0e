-- Reference result of the stream_dedupe_snapshots job over the input tables.
SELECT DISTINCT * FROM bronze_snapshots WHERE LOADED_DATE IS NOT NULL
