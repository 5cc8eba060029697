"""Constants and column names shared by the apps, the catalog and the marts."""

# The business time zone, the two parameter keys expected on every event, and the platform
# whose data quality metrics are matched regardless of app version.
TIME_ZONE = "Asia/Seoul"
EVENT_ID_KEY = "event_id"
SESSION_ID_KEY = "ga_session_id"
VERSIONLESS_PLATFORM = "Web"

DAY = "event_date"
TIME = "event_timestamp"
USER = "user_pseudo_id"
SEGMENT = (DAY, "platform", "version")
SESSION = (USER, "session_id")
