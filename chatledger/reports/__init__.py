"""Reports over flat log rows, the warehouse tables and the exports."""
