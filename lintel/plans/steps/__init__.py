"""Individual report steps run on full tables, for inspecting a stage or feeding another tool."""
