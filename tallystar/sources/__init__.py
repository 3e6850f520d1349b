"""Reading operational tables, the lake's dated snapshots and staged files."""
