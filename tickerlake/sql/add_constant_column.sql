-- Reference result of the add_constant_column job over the input tables.
SELECT *, 'screener' AS source FROM bronze_snapshots
