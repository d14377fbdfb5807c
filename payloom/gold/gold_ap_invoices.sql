SELECT * EXCLUDE (loaded_at, place) FROM ${gold_history} WHERE place = 1
