SELECT * FROM cities
