SELECT port_code FROM ports
