"""Models for imputing missing catalog values and tuning loads."""
