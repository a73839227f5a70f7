"""Zip prefix geolocation, city name standardization and delivery network planning."""
