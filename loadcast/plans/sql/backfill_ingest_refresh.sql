-- uses: fully_loaded_joined as joined, features_of_joined
SELECT * EXCLUDE (state) FROM features_of_joined
