"""Jobs of the user-activity warehouse. Each job takes a session and the folder holding the
input tables (``user_behaviour_raw``, ``profile_updates``, ``country_source`` as Parquet) and
returns a DataFrame; jobs that load or write do so under the session's checkpoint folder."""
