-- The snapshots whose payload is a valid profile.
-- uses: valid_profiles
SELECT * FROM profile_snapshots JOIN valid_profiles ON raw = payload
