SELECT zipcode FROM delivery_backlog
