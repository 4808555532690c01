"""Fixed sentinel texts written where a value is unknown."""

# Link id written when a raw link row has no inventor or company id.
UNKNOWN_ID = "UNKNOWN"
# Name or country of an inventor without one.
UNKNOWN = "Unknown"
# Name of a company without any printed organization name.
UNKNOWN_ASSIGNEE = "Unknown Assignee"
# Abstract of a patent without one.
NO_ABSTRACT = "No abstract available"
# Inventor name on dashboard fact rows whose inventor is not in the inventor table.
UNKNOWN_INVENTOR = "Unknown Inventor"
