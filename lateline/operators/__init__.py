"""DataFrame transformations that make up the delay reporting pipeline.

Data flows through the modules in this order: `editions` keeps the timetable current, `schedule`
filters it for each watch, `updates` flattens the polls, `board` joins the two, `report` selects the
delayed trips, `messages` renders them and `alerts` writes the payloads to the outbox.
"""
