"""Sources and sinks: feeds, the `;` extract dialect, lake tables, search documents."""
