from hypothesis import HealthCheck, settings

# These tests share the machine with a Spark session, so timing checks are unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")
