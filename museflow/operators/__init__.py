"""DataFrame -> DataFrame operators of the kiosk feed."""
