"""Standard monthly reports, computed from prepared weather data."""
