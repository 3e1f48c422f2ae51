"""Reading warehouse tables and statement files, and writing tables and exports."""
