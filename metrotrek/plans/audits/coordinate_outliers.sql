SELECT state_id, msa_id, longitude, latitude, problem, miles_from_centre FROM outlying_points
