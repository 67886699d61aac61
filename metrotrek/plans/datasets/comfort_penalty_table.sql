SELECT msa_id, state_id, month, weather_dusk, weather_noon, weather FROM penalties
