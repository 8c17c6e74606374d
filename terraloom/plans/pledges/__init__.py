"""Text analysis, term counts and term co-occurrence graphs for national climate pledges."""
