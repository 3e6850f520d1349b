SELECT * FROM ({dim_user}) dim_user
