"""Column roles, vocabularies and thresholds shared by every job.

Everything that a deployment may want to change (column names, the action
allow-list, time-of-day edges) lives here as plain values so that operators
take them as parameters instead of hard-coding them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 15 behavioural actions, in the column order of the weekly feature table.
BEHAVIOURAL_ACTIONS: tuple[str, ...] = (
    "Content_Study",
    "Video_Watch",
    "Assessment_Start",
    "Assessment_Submit",
    "Assignment_Start",
    "Assignment_Submit",
    "Synchronous_Join",
    "Synchronous_Leave",
    "Forum_View",
    "Forum_Post",
    "Feedback_Review",
    "Dashboard_View",
    "Grade_Check",
    "Resource_Download",
    "Page_Navigation",
)

# Session markers written by the learning platform.
LOGIN_ACTION = "Login"
LOGOUT_ACTION = "Logout"

# Four wall-clock time-of-day bins used by the features: (name, first hour, last hour).
# Every hour not covered by the first three bins is Night (0-5 and 22-23).
TIME_BINS: tuple[tuple[str, int, int], ...] = (
    ("Morning", 6, 11),
    ("Afternoon", 12, 17),
    ("Evening", 18, 21),
)
NIGHT_BIN = "Night"
TIME_BIN_NAMES: tuple[str, ...] = tuple(b[0] for b in TIME_BINS) + (NIGHT_BIN,)

# Three-bin day part stored with the raw events: Morning 5-11, Afternoon 12-16, else Evening.
DAY_PARTS: tuple[tuple[str, int, int], ...] = (
    ("Morning", 5, 11),
    ("Afternoon", 12, 16),
)
DAY_PART_OTHER = "Evening"

# Resource category of each action, as logged by the platform.
ACTION_CATEGORIES: dict[str, str] = {
    "Login": "System",
    "Logout": "System",
    "Content_Study": "Asynchronous Content",
    "Video_Watch": "Asynchronous Content",
    "Resource_Download": "Asynchronous Content",
    "Assessment_Start": "Assessment Platform",
    "Assessment_Submit": "Assessment Platform",
    "Assignment_Start": "Assessment Platform",
    "Assignment_Submit": "Assessment Platform",
    "Synchronous_Join": "Live Classroom",
    "Synchronous_Leave": "Live Classroom",
    "Forum_View": "Discussion Board",
    "Forum_Post": "Discussion Board",
    "Feedback_Review": "Navigation",
    "Dashboard_View": "Navigation",
    "Grade_Check": "Navigation",
    "Page_Navigation": "Navigation",
}

# Who opens each kind of staff-student interaction; types not listed have no known sender.
TEACHER_INTERACTIONS: tuple[str, ...] = ("Teacher_Feedback", "Progress_Alert", "Office_Hours_Invite")
STUDENT_INTERACTIONS: tuple[str, ...] = ("Direct_Message", "Help_Request", "Peer_Comment")

# Text values of an at-risk flag that mean "true" (after trimming and lower-casing).
TRUTHY_VALUES: tuple[str, ...] = ("true", "1", "yes", "at-risk", "at_risk")

# Default school year of the calendar jobs.
SCHOOL_YEAR_START = "2025-08-15"
SCHOOL_YEAR_END = "2026-06-10"

ACT_PREFIX = "act__"
TIME_PREFIX = "time__"
VOLUME_COLUMNS: tuple[str, ...] = ("n_sessions", "active_days", "total_actions")


def action_columns(actions: tuple[str, ...] = BEHAVIOURAL_ACTIONS) -> list[str]:
    return [ACT_PREFIX + a for a in actions]


def time_columns(bins: tuple[str, ...] = TIME_BIN_NAMES) -> list[str]:
    return [TIME_PREFIX + b for b in bins]


def shape_columns(actions: tuple[str, ...] = BEHAVIOURAL_ACTIONS) -> list[str]:
    """The 19 action and time-of-day columns that describe a week's shape."""
    return action_columns(actions) + time_columns()


@dataclass(frozen=True)
class LogRoles:
    """Names of the columns that play each role in an event log."""

    entity: str = "Student_ID"
    time: str = "Timestamp"
    session: str = "Session_ID"
    action: str = "Action_Type"
    duration: str = "Duration_Seconds"
    truth: str = "Archetype"
    actions: tuple[str, ...] = field(default=BEHAVIOURAL_ACTIONS)


DEFAULT_ROLES = LogRoles()
