SELECT * FROM ({dim_track}) dim_track
