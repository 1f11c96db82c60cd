SELECT * FROM clean_station_weather
