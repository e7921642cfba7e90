"""DataFrame -> DataFrame operators of the onboarding analytics."""
