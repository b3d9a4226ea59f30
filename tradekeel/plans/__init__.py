"""Jobs that write to a warehouse. Each runs in one or two transactions and is safe to rerun."""
