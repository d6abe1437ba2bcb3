"""Text layouts of the application logs, as Java regular expressions and
datetime patterns."""

# One application log line. Groups: log time, event time, level, pid, thread,
# class name, message. Runs of spaces separate the fields (exactly one space on
# each side of '---'). The pattern is searched for, so leading junk is allowed,
# and the message ends at the first line terminator.
LOG_LINE_PATTERN = (
    r"(\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d.\d\d\dZ) +"
    r"(\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d.\d\d\d) +"
    r"(\S+) +(\d+) --- \[(\S+)\] +(\S+) +: +(.*)"
)

# A whole message that looks like a page request (no space needed before the
# later labels).
REQUEST_MESSAGE_SHAPE = r"^Method: .*Resource: .*Duration: .*$"

# Extraction of a request message. Groups: method, page, duration; greedy.
REQUEST_PATTERN = r"Method: (.*) Resource: (.*) Duration: (.*)"

# A duration must be a plain signed integer of ASCII digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"

# The log-time token on its own: ISO date, 'T', time with milliseconds, 'Z'.
LOG_TIME_TOKEN = r"^\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d\d\dZ$"

# Datetime patterns of the two clocks. The trailing 'X' reads the literal 'Z'
# (appended for the event time) as UTC, so parsing never depends on the
# session time zone.
LOG_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSX"

# Field separator used when one regex pass rewrites a match into its groups.
# Groups 1-6 cannot hold whitespace and the message cannot hold a line
# terminator, so a newline never occurs inside a group.
GROUP_SEPARATOR = "\n"
