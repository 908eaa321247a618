-- uses: new_snapshots
SELECT * FROM new_snapshots
