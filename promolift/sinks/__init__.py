"""Written tables and exports."""
