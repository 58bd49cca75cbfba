"""Dashboard reports built from the raw weather, air quality, news, bike and crime tables."""
